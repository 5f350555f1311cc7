"""Vehicle registry history: purchases and subsequent updates, ordered by effective time."""
