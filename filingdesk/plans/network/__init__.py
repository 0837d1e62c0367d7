"""Network analysis of insiders and the companies they trade."""
