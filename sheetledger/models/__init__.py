"""Statistical benchmark models for rates and costs, trained on data in the store."""
