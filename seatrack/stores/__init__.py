"""Persistent tables that are updated incrementally, applying each delivery exactly once."""
