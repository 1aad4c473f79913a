"""Statistical analyses and models of warehouse data that go beyond simple averages."""
