"""Analytics built on the marts and events: form, tactics, player comparison and ML models."""
