"""Fitted models. Predictive models also return the actual outcomes so that they can be evaluated."""
