"""NumPy routines that run inside Spark tasks on grouped rows.

Each series has its own linear model and trees, but ``pyspark.ml`` fits only one model per job. Spark
therefore builds, splits, scales and distributes the rows, and evaluates and ranks the models. These
helpers only handle model fitting and prediction.
"""
