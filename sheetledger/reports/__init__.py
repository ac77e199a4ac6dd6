"""Reports over the store: current and historical billing rates, market rates, and budgets."""
