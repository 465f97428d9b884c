"""Pattern mining and predictive models for the retail data."""
