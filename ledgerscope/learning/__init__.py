"""Models trained on ledgers, historical risk scores and review verdicts."""
