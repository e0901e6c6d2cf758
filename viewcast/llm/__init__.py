"""Training-data operators for language models: filtering, de-duplication, mixing, encoding and scoring."""
