"""Predictive models: risk scores, visit forecasts and the payer mix."""
