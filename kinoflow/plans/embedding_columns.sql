SELECT vid, vid_embedding[1] AS e0, vid_embedding[2] AS e1, vid_embedding[3] AS e2, vid_embedding[4] AS e3,
       vid_embedding[5] AS e4, vid_embedding[6] AS e5, vid_embedding[7] AS e6, vid_embedding[8] AS e7
FROM video_embeddings
