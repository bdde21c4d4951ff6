"""polyrisk: binary classification over wide cohort tables, on Spark.

Profiles and validates polygenic-risk cohort files, encodes and screens
features by exact ROC AUC or mutual information, reduces them with PCA or
partial least squares, builds reproducible stratified splits, fits and tunes
logistic regression and tree ensembles, evaluates model runs from a
probability log and scores participants. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
