"""Operators for preparing language-model training text: cleaning, de-duplication, mixing, packing and archiving.

Each module holds one operator with a general interface and the job that
applies it to the landed ``documents`` or ``pages`` table.
"""
