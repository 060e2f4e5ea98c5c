"""Rating predictors.  Each ``fit_*`` takes valid ratings and returns a model whose
``predict(pairs)`` adds a ``prediction`` column, clipped to the rating scale, to a
frame of (user_id, item_id) pairs.  A side (user or item) is unknown when its id
is NULL or it has no rating in the training data."""
