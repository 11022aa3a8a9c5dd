"""Models trained on warehouse data. Only their coefficients leave the cluster."""
