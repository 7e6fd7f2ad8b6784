"""Tests for the text and vector operators. All texts, chats and URLs are synthetic."""
