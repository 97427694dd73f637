"""Models trained on stored data and simulator exports."""
