"""Multi-step jobs over the stored warehouse and the raw deliveries."""
