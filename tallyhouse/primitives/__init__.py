"""Scalable, domain-agnostic primitives: joins, ranking, quantiles and scratch storage."""
