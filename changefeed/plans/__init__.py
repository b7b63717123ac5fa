"""Domain transformations, one package per topic.

Each topic's modules define DataFrame transformations. Its ``queries`` module applies them to the tables in a data
directory, and its ``sql`` directory holds equivalent SQL queries that the tests use as a reference.
"""
