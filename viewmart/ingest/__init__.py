"""Transform incoming forms and playback reports into star schema rows, without writing to the star schema."""
