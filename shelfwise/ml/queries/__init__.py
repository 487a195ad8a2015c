"""Machine learning jobs over the input tables. Each job publishes its fitted artifacts as one version of `output`."""
