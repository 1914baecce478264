"""Structured Streaming jobs: continuous capture and live 24-hour traffic."""
