"""Pipelines for predicting the error between a parcel's estimated and actual sale price."""
