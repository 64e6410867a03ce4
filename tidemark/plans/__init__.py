"""Model plans: staging models, marts and the refresh that publishes and checks them."""
