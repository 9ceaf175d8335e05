"""castgraph: a PySpark engine for collaboration graphs of people and movies."""
