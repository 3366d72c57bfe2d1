"""Operators that turn a web corpus into training data for language models.

The subpackage is optional: it uses the library's general helpers, and nothing else imports it.
"""
