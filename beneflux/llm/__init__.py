"""Operators that turn raw text, vectors and chats into training data for language models."""
