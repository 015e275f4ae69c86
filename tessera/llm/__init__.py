"""Corpus operators for preparing language-model training data.

Every operator takes DataFrames and returns DataFrames; tables that cut
lineage are written under the cluster's shared checkpoint folder.
"""
