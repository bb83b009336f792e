"""Preparation of training text: filters, near-duplicate search, mixing and token files.

Every operator takes and returns DataFrames; ``queries`` applies each of them to the
tables of a store folder. Nothing outside this subpackage imports it.
"""
