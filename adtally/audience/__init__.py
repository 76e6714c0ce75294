"""Audience analytics: campaign reach and subsequent user behaviour.

User ids are compared as exact strings. Unless a function takes the users table, any non-null id
counts as a user.
"""
