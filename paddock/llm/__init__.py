"""Text, vector and page operators for preparing training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables (documents, labels, embeddings, pages).
"""
