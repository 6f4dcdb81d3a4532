"""Prompt formatting, tokenization and distributed training of small language models."""
