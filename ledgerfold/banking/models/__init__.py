"""Models trained on the banking data. `train` saves a model to a directory, and `score` loads it in any later job."""
