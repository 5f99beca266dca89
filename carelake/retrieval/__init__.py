"""Extractive question answering: chunk, index, search, rerank, then cite one passage or refuse."""
