"""Process monthly employment releases from downloaded zip archives into typed records."""
