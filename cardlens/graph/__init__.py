"""Graphs of users, cards, categories and merchants, and the algorithms that run on them."""
