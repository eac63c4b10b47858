"""Operators for preparing language-model training data at scale.

Each module holds one operator with its own general interface; ``queries`` has the
jobs ``run_<name>(spark, tables_dir)`` that apply them to whole tables.
"""
