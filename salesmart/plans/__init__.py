"""Jobs that chain the operators, write the warehouse and report on it."""
