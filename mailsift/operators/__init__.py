"""DataFrame operators: featurisation, splitting, metrics and the learners."""
