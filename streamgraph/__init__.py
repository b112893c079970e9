"""streamgraph: text, keyed-topic and property-graph analytics on Spark DataFrames.

Subpackages:

* :mod:`streamgraph.functions` - column functions (splitting, parsing, sampling)
* :mod:`streamgraph.sources` / :mod:`streamgraph.sinks` - tables, topics, text files
* :mod:`streamgraph.operators` - records, aggregates, running scans, keyed state, graphs
* :mod:`streamgraph.plans` - the named jobs, as batch DataFrames
* :mod:`streamgraph.streaming` - the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
