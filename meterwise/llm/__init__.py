"""Preparing text for training language models: cleaning, duplicate removal, decontamination and mixing.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns); ``jobs`` has the ready-made entry
points over a folder of delivered tables.
"""
