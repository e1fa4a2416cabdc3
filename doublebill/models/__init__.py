"""Recommenders and other models trained on ratings, and their evaluation."""
