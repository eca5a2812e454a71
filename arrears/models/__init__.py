"""The five classifiers, hyperparameter tuning, and persistence of models with their feature preprocessing.

Classifiers are trained on rows with ``id``, ``label`` and a feature ``vector``. Their ``score`` method
replaces ``vector`` with ``score``, the probability of label 1.
"""
