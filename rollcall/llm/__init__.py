"""Operations on text corpora for training data: scoring, near duplicates, filters and mixing.

Every operator takes DataFrames with the columns ``doc_id`` and ``text`` (other
columns are ignored, whatever their names) and returns a DataFrame. Nothing else
in the library imports this subpackage.
"""
