"""tonerank: article selection, sentiment scoring and ranking on Spark.

Subpackages:

* ``functions``  column expressions for markup cleaning, tokens and sentences;
* ``operators``  DataFrame operators (articles, lexicon scorer, selection,
  rankings, summaries, training, scoring dispatch, evaluation);
* ``sources``    table access, landed-file parsers, file writers, request store;
* ``streaming``  the scoring stream with exactly-once batch output;
* ``plans``      jobs of ``(spark, folder)`` composing the operators.
"""
