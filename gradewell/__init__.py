"""gradewell: essay-grading analytics on Spark DataFrames.

The package turns a corpus of human-graded essays into normalised labels,
text features, document vectors, collinearity diagnostics and fitted
regressors, and grades new essays with them.  Every step is a Spark job over
DataFrames; only bounded summaries (moment matrices, weights, small lookup
tables) ever reach the Spark driver.

Layout:

* ``sources``   -- reading and writing tables, exports and stored stages
* ``functions`` -- Column expressions for text (counts, cleaning, tokens)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs composed from the operators
* ``streaming`` -- Structured Streaming versions of the corpus jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
