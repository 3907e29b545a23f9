-- The live feature set with its predictions.
WITH inputs AS {live_set}
SELECT * FROM {model_scores}
