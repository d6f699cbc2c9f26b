"""riffle: recommendation and engagement analytics for a music service, as Spark jobs.

Subpackages:

* ``sources``: declared table schemas, readers, versioned storage and keyed sinks;
* ``functions``: shared column expressions and parallel ordinal numbering;
* ``operators``: DataFrame-in, DataFrame-out building blocks (catalog cleaning,
  feedback state, profiles, similarity search, recommendations, metrics);
* ``plans``: whole jobs over a folder of raw tables, with their outputs;
* ``streaming``: the same jobs over Structured Streaming sources, restartable.
"""
