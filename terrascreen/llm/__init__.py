"""Training-data operators over document, page and conversation tables.

Each module holds one operator as a general function over DataFrames and a
job of ``(spark, folder)`` that applies it to the folder's whole table.
Nothing outside this subpackage imports it.
"""
