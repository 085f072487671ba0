"""Training and scoring of gradient-boosted tree rankers (LambdaMART) on Spark.

``training_set`` bins the rows and shuffles them into ``blocks`` of sessions. ``boosting`` grows
trees in ``passes`` over those blocks: tasks build ``histograms`` of ``lambdarank`` gradients, and
shuffles aggregate these ``partials``. ``early_stopping`` and ``tuning`` evaluate the trees on
held-out sessions. ``scoring`` applies the resulting ``model``, and ``sweeps`` compares variants.
"""
