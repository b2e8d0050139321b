"""Tests for the training data preparation operators. All texts, pages and chat turns are synthetic."""
