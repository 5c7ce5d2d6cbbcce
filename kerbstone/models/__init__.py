"""The severity classifier: boosting on Spark ML trees, scoring, saving and inspection."""
