"""Operators that turn crawled text and chat logs into training data."""
