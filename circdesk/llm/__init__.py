"""Preparation of language-model training data: formatting, filtering, de-duplication and packing.

Every operator takes and returns DataFrames and reads only the columns it
names, so extra columns never clash.  Nothing outside this subpackage imports it.
"""
