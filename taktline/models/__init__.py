"""Statistical models fitted to cycle data: limits, effects, predictions and repairs."""
