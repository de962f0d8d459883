"""End-to-end jobs: loads, feeds and analyses over landed documents."""
