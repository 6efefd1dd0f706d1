"""Subscription analytics: recurring revenue, MRR movements, continuous coverage, renewals and plan mix."""
