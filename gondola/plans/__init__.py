"""Multi-step jobs: snapshot load and publish, current-price upserts."""
