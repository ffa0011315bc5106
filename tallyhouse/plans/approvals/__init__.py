"""Approval items and their actions: current status, progress, turnaround and backlog."""
