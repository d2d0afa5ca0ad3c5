"""Model recipes, tuning, the v1 GLM, stacking and model storage (``pyspark.ml``)."""
