"""Models trained on reviewed transactions to complement the fixed rules."""
