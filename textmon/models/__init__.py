"""Training, packaging and batch scoring of text classifiers."""
