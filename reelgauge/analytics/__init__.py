"""Provider, product and audience analytics that supplement the six reports."""
