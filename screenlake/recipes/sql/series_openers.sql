SELECT tconst, parentTconst FROM typed_title_episode WHERE seasonNumber = 1 AND episodeNumber = 1
