"""Feature engineering, models and model evaluation.

Models are trained on *examples*: rows with a unique bigint ``id``, a ``features`` array of finite doubles and, where
required, an integer ``label``.
"""
